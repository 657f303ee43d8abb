"""A small parallel corpus for training the spelling model, with one sample text per language.

The texts were written for this purpose and have roughly the same meaning, so they differ in
letters, suffixes and stop words rather than topic. They describe software changes in the past
tense, the passive and the imperative, because commit messages use those forms.
"""

SAMPLE_TEXTS = {
    "en": """Yesterday we worked on the program all day because the users could not find their
        data. I have rewritten the old code, and the search is much faster now. The settings were
        simplified and unnecessary dependencies were dropped. Please check the connection to the
        database, show a warning and send the message again. Support for other languages is still
        missing, but the documentation already explains how everything should work. Improving
        security and making the tests pass will be our next steps.""",
    "es": """Ayer trabajamos todo el día en el programa porque los usuarios no podían encontrar sus
        datos. He reescrito el código antiguo y la búsqueda es mucho más rápida ahora. Se simplificó
        la configuración y se quitaron las dependencias innecesarias. Por favor, comprueba la
        conexión con la base de datos, muestra un aviso y envía el mensaje otra vez. Todavía falta
        el soporte de otros idiomas, pero la documentación ya explica cómo debería funcionar todo.
        Mejorar la seguridad y el rendimiento serán nuestros siguientes pasos.""",
    "pt": """Ontem trabalhamos o dia inteiro no programa porque os usuários não conseguiam encontrar
        os seus dados. Reescrevi o código antigo e a pesquisa ficou muito mais rápida agora. As
        configurações foram simplificadas e as dependências desnecessárias foram retiradas. Por
        favor, verifique a conexão com o banco de dados, mostre um aviso e envie a mensagem
        novamente. Ainda falta o suporte a outros idiomas, mas a documentação já explica como tudo
        deveria funcionar. Melhorar a segurança e o desempenho serão os nossos próximos passos.""",
    "fr": """Hier nous avons travaillé toute la journée sur le programme parce que les utilisateurs
        ne trouvaient pas leurs données. J'ai réécrit l'ancien code et la recherche est beaucoup plus
        rapide maintenant. Les paramètres ont été simplifiés et les dépendances inutiles ont été
        retirées. Vérifie la connexion à la base de données, affiche un avertissement et envoie le
        message encore une fois. La prise en charge des autres langues manque toujours, mais la
        documentation explique déjà comment tout doit fonctionner. Améliorer la sécurité et la
        gestion des droits seront nos prochaines étapes.""",
    "de": """Gestern haben wir den ganzen Tag an dem Programm gearbeitet, weil die Benutzer ihre
        Daten nicht finden konnten. Ich habe den alten Code umgeschrieben, und die Suche ist jetzt
        viel schneller. Die Einstellungen wurden vereinfacht und unnötige Abhängigkeiten gelöscht.
        Bitte prüfe die Verbindung zur Datenbank, zeige eine Warnung und sende die Nachricht erneut.
        Die Unterstützung weiterer Sprachen fehlt noch, aber die Dokumentation erklärt bereits, wie
        alles funktionieren soll. Die Verbesserung der Sicherheit ist unser nächster Schritt.""",
    "it": """Ieri abbiamo lavorato tutto il giorno sul programma perché gli utenti non riuscivano a
        trovare i loro dati. Ho riscritto il vecchio codice e adesso la ricerca è molto più veloce.
        Le impostazioni sono state semplificate e le dipendenze inutili sono state tolte. Per favore
        controlla la connessione alla banca dati, mostra un avviso e invia ancora il messaggio. Manca
        il supporto per altre lingue, ma la documentazione spiega già come dovrebbe funzionare ogni
        cosa. Migliorare la sicurezza e la gestione degli accessi saranno i nostri prossimi passi.""",
    "nl": """Gisteren hebben we de hele dag aan het programma gewerkt, omdat de gebruikers hun
        gegevens niet konden vinden. Ik heb de oude code herschreven en het zoeken gaat nu veel
        sneller. De instellingen zijn vereenvoudigd en onnodige afhankelijkheden zijn weggehaald.
        Controleer de verbinding met de databank, toon een waarschuwing en verstuur het bericht
        opnieuw. Ondersteuning voor andere talen ontbreekt nog, maar de documentatie legt al uit hoe
        alles moet werken. Het verbeteren van de beveiliging is onze volgende stap.""",
    "pl": """Wczoraj cały dzień pracowaliśmy nad programem, ponieważ użytkownicy nie mogli znaleźć
        swoich danych. Przepisałem stary kod i wyszukiwanie jest teraz znacznie szybsze. Uproszczono
        ustawienia i wyrzucono zbędne zależności. Proszę, sprawdź połączenie z bazą danych, wyświetl
        ostrzeżenie i wyślij wiadomość ponownie. Nadal brakuje wsparcia dla innych języków, ale
        dokumentacja wyjaśnia już, jak wszystko powinno działać. Zwiększenie bezpieczeństwa i
        wydajności będzie naszym następnym krokiem.""",
    "tr": """Dün bütün gün program üzerinde çalıştık çünkü kullanıcılar verilerini bulamıyordu. Eski
        kodu yeniden yazdım ve arama şimdi çok daha hızlı. Ayarlar sadeleştirildi ve gereksiz
        bağımlılıklar çıkarıldı. Lütfen veritabanı bağlantısını kontrol et, bir uyarı göster ve
        mesajı tekrar gönder. Diğer dillerin desteği hâlâ eksik, ancak belgeler her şeyin nasıl
        çalışması gerektiğini açıklıyor. Güvenliği iyileştirmek sonraki adımımız olacak.""",
    "id": """Kemarin kami mengerjakan program sepanjang hari karena pengguna tidak dapat menemukan
        data mereka. Saya sudah menulis ulang kode lama dan pencarian sekarang jauh lebih cepat.
        Pengaturan disederhanakan dan ketergantungan yang tidak diperlukan dibuang. Silakan periksa
        sambungan ke basis data, tampilkan peringatan dan kirim pesan sekali lagi. Dukungan bahasa
        lain masih belum tersedia, tetapi dokumentasi telah menjelaskan bagaimana semuanya
        seharusnya berjalan. Meningkatkan keamanan adalah langkah kami berikutnya.""",
    "vi": """Hôm qua chúng tôi làm việc cả ngày với chương trình vì người sử dụng không tìm thấy dữ
        liệu của họ. Tôi đã viết lại mã cũ và việc tìm kiếm bây giờ nhanh hơn nhiều. Các cài đặt được
        đơn giản hóa và những phụ thuộc không cần thiết bị loại bỏ. Hãy kiểm tra kết nối tới cơ sở dữ
        liệu, hiển thị cảnh báo và gửi tin nhắn lần nữa. Vẫn còn thiếu hỗ trợ ngôn ngữ khác, nhưng
        tài liệu giải thích mọi thứ hoạt động thế nào. Cải thiện bảo mật sẽ là bước tiếp theo.""",
    "sv": """Igår arbetade vi hela dagen med programmet eftersom användarna inte kunde hitta sina
        uppgifter. Jag har skrivit om den gamla koden och sökningen är mycket snabbare nu.
        Inställningarna förenklades och onödiga beroenden togs bort. Kontrollera anslutningen till
        databasen, visa en varning och skicka meddelandet igen. Stödet för andra språk saknas
        fortfarande, men dokumentationen förklarar redan hur allting ska fungera. Att förbättra
        säkerheten och hanteringen av rättigheter blir vårt nästa steg.""",
    "cs": """Včera jsme celý den pracovali na programu, protože uživatelé nemohli najít své údaje.
        Přepsal jsem starý kód a vyhledávání je teď mnohem rychlejší. Nastavení bylo zjednodušeno a
        zbytečné závislosti byly odebrány. Prosím zkontroluj připojení k databázi, zobraz varování a
        odešli zprávu znovu. Podpora dalších jazyků stále chybí, ale dokumentace už vysvětluje, jak
        má všechno fungovat. Vylepšit zabezpečení a zpracování požadavků bude náš příští krok.""",
    "ro": """Ieri am lucrat toată ziua la program deoarece utilizatorii nu își puteau găsi datele.
        Am rescris codul vechi, iar căutarea este mult mai rapidă acum. Setările au fost simplificate
        și dependențele inutile au fost scoase. Te rog verifică conexiunea la baza de date, afișează
        un avertisment și trimite mesajul încă o dată. Suportul altor limbi lipsește, însă
        documentația explică deja cum trebuie să funcționeze totul. Îmbunătățirea securității și
        gestionarea drepturilor proiectului vor fi următorii noștri pași.""",
    "hu": """Tegnap egész nap a programon dolgoztunk, mert a felhasználók nem találták az adataikat.
        Átírtam a régi kódot, és a keresés most sokkal gyorsabb. A beállítások egyszerűsítve, a
        felesleges függőségek eltávolítva. Kérlek, ellenőrizd az adatbázis kapcsolatát, jeleníts meg
        egy figyelmeztetést, és küldd el újra az üzenetet. Más nyelvek támogatása még hiányzik, de a
        dokumentációban már szerepel, hogyan kell mindennek működnie. A biztonság növelése és a
        jogok kezelése lesz a következő lépésünk.""",
    "da": """I går arbejdede vi hele dagen på programmet, fordi brugerne ikke kunne finde deres
        oplysninger. Jeg har omskrevet den gamle kode, og søgningen er meget hurtigere nu.
        Indstillingerne blev forenklet, og unødvendige afhængigheder blev taget ud. Tjek forbindelsen
        til databasen, vis en advarsel og send beskeden igen. Understøttelse af andre sprog mangler
        stadig, men dokumentationen forklarer allerede, hvordan alting skal virke. At forbedre
        sikkerheden og håndteringen af rettigheder bliver vores næste skridt.""",
    "no": """I går jobbet vi hele dagen med programmet fordi brukerne ikke kunne finne opplysningene
        sine. Jeg har skrevet om den gamle koden, og søket er mye raskere nå. Innstillingene ble
        forenklet, og unødvendige avhengigheter ble tatt ut. Sjekk tilkoblingen til databasen, vis en
        advarsel og send meldingen på nytt. Støtte for andre språk mangler fortsatt, men
        dokumentasjonen forklarer allerede hvordan alt skal fungere. Å forbedre sikkerheten og
        håndteringen av rettigheter blir vårt neste steg.""",
    "fi": """Eilen työskentelimme koko päivän ohjelman parissa, koska käyttäjät eivät löytäneet
        tietojaan. Kirjoitin vanhan koodin uudelleen, ja haku on nyt paljon nopeampi. Asetuksia on
        yksinkertaistettu ja turhat riippuvuudet on siivottu pois. Tarkista yhteys tietokantaan, näytä
        varoitus ja lähetä viesti uudestaan. Muiden kielten tuki puuttuu vielä, mutta ohjeissa
        kerrotaan jo, miten kaiken pitäisi toimia. Turvallisuuden parantaminen ja oikeuksien
        käsittely ovat seuraavat askeleemme.""",
    "ca": """Ahir vam treballar tot el dia en el programa perquè els usuaris no podien trobar les
        seves dades. He reescrit el codi antic i ara la cerca és molt més ràpida. S'ha simplificat la
        configuració i s'han tret les dependències innecessàries. Si us plau, comprova la connexió amb
        la base de dades, mostra un avís i envia el missatge una altra vegada. Encara falta el suport
        d'altres llengües, però la documentació ja defineix com hauria de funcionar això. Millorar la
        seguretat, el rendiment i les traduccions seran els nostres següents passos.""",
    "sk": """Včera sme celý deň pracovali na programe, pretože používatelia nemohli nájsť svoje
        údaje. Prepísal som starý kód a vyhľadávanie je teraz oveľa rýchlejšie. Nastavenia boli
        zjednodušené a zbytočné závislosti boli odobraté. Prosím skontroluj pripojenie k databáze,
        zobraz varovanie a odošli správu znova. Podpora ďalších jazykov stále chýba, ale dokumentácia
        už vysvetľuje, ako má všetko fungovať. Vylepšiť zabezpečenie bude náš budúci krok.""",
    "hr": """Jučer smo cijeli dan radili na programu jer korisnici nisu mogli pronaći svoje podatke.
        Ponovno sam napisao stari kod i pretraživanje je sada mnogo brže. Postavke su pojednostavljene
        i nepotrebne ovisnosti su izbačene. Molim te provjeri vezu s bazom podataka, prikaži
        upozorenje i pošalji poruku još jednom. Podrška za druge jezike i dalje nedostaje, ali
        dokumentacija već objašnjava kako sve treba raditi. Poboljšanje sigurnosti i upravljanje
        pravima bit će naši sljedeći koraci.""",
    "sl": """Včeraj smo ves dan delali na programu, ker uporabniki niso mogli najti svojih podatkov.
        Staro kodo sem napisal znova in iskanje je zdaj veliko hitrejše. Nastavitve so bile
        poenostavljene in nepotrebne odvisnosti izbrisane. Prosim preveri povezavo z zbirko podatkov,
        prikaži opozorilo in še enkrat pošlji sporočilo. Podpora za druge jezike še vedno manjka,
        vendar dokumentacija že pojasnjuje, kako naj vse deluje. Izboljšanje varnosti bo naš
        naslednji korak.""",
    "lt": """Vakar visą dieną dirbome prie programos, nes naudotojai negalėjo rasti savo duomenų.
        Perrašiau seną kodą, ir paieška dabar daug greitesnė. Nustatymai buvo supaprastinti, o
        nereikalingos priklausomybės išmestos. Prašau patikrinti ryšį su duomenų baze, parodyti
        įspėjimą ir išsiųsti pranešimą dar kartą. Kitų kalbų palaikymas vis dar nesukurtas, tačiau
        dokumentacijoje jau paaiškinta, kaip viskas turi veikti. Saugumo gerinimas ir teisių valdymas
        bus kiti mūsų žingsniai.""",
    "lv": """Vakar mēs visu dienu strādājām pie programmas, jo lietotāji nevarēja atrast savus datus.
        Es pārrakstīju veco kodu, un meklēšana tagad ir daudz ātrāka. Iestatījumi tika vienkāršoti un
        liekās atkarības izmestas. Lūdzu, pārbaudi savienojumu ar datubāzi, parādi brīdinājumu un
        nosūti ziņojumu vēlreiz. Citu valodu atbalsts joprojām nav izveidots, taču dokumentācija jau
        paskaidro, kā visam jādarbojas. Uzlabot drošību būs mūsu nākamais solis.""",
    "et": """Eile töötasime terve päeva programmi kallal, sest kasutajad ei leidnud oma andmeid.
        Kirjutasin vana koodi ümber ja otsing on nüüd palju kiirem. Seaded on lihtsustatud ja
        tarbetud sõltuvused kustutatud. Palun kontrolli ühendust andmebaasiga, näita hoiatust ja saada
        sõnum uuesti. Teiste keelte tugi on veel puudu, kuid juhend selgitab juba, kuidas kõik peaks
        toimima. Turvalisuse suurendamine ja õiguste haldamise täiendamine on meie järgmised
        sammud.""",
    "sq": """Dje punuam gjithë ditën me programin sepse përdoruesit nuk mund t'i gjenin të dhënat e
        tyre. E kam rishkruar kodin e vjetër dhe kërkimi tani është shumë më i shpejtë. Cilësimet u
        thjeshtuan dhe varësitë e panevojshme u fshinë. Të lutem kontrollo lidhjen me bazën, shfaq një
        paralajmërim dhe dërgo mesazhin përsëri. Mbështetja për gjuhë të tjera ende mungon, por
        dokumentacioni shpjegon si duhet të funksionojë gjithçka.""",
    "sw": """Jana tulifanya kazi kwenye programu siku nzima kwa sababu watumiaji hawakuweza kupata
        taarifa zao. Nimeandika upya msimbo wa zamani na utafutaji sasa ni wa haraka zaidi. Mipangilio
        imerahisishwa na vitegemezi visivyohitajika vimefutwa. Tafadhali kagua muunganisho wa
        hifadhidata, onyesha onyo na utume ujumbe tena. Msaada wa lugha nyingine bado haupo, lakini
        nyaraka tayari zinaeleza jinsi kila kitu kinavyopaswa kufanya kazi. Kuboresha usalama itakuwa
        hatua yetu inayofuata.""",
    "tl": """Kahapon ay buong araw kaming nagtrabaho sa programa dahil hindi mahanap ng mga gumagamit
        ang kanilang datos. Isinulat kong muli ang lumang kodigo at mas mabilis na ngayon ang
        paghahanap. Pinasimple ang mga pagpipilian at inalis ang hindi kailangan. Pakisuri ang
        koneksyon, magpakita ng babala at ipadala ulit ang mensahe. Kulang pa rin ang suporta sa ibang
        wika, ngunit ipinapaliwanag ng dokumentasyon kung paano dapat gumana ang lahat.""",
    "af": """Gister het ons die hele dag aan die program gewerk, omdat die gebruikers nie hulle data
        kon kry nie. Ek het die ou kode herskryf en die soektog is nou baie vinniger. Die instellings
        is vereenvoudig en onnodige afhanklikhede is uitgehaal. Kyk asseblief na die verbinding met die
        databasis, wys 'n waarskuwing en stuur die boodskap weer. Ondersteuning vir ander tale ontbreek
        steeds, maar die dokumentasie verduidelik reeds hoe alles moet werk.""",
    "cy": """Ddoe buom yn gweithio ar y rhaglen drwy'r dydd oherwydd nad oedd y defnyddwyr yn gallu
        dod o hyd i'w data. Rydw i wedi ailysgrifennu'r hen god ac mae'r chwilio yn llawer cyflymach
        nawr. Cafodd y gosodiadau eu symleiddio a dilëwyd dibyniaethau diangen. Gwiriwch y cysylltiad
        â'r gronfa ddata, dangoswch rybudd ac anfonwch y neges eto. Mae cefnogaeth i ieithoedd eraill
        ar goll, ond mae'r ddogfennaeth yn esbonio sut y dylai popeth weithio.""",
    "ru": """Вчера мы весь день работали над программой, потому что пользователи не могли найти свои
        данные. Я переписал старый код, и поиск теперь работает гораздо быстрее. Настройки были
        упрощены, а лишние зависимости убраны. Пожалуйста, проверь соединение с базой данных, покажи
        предупреждение и отправь сообщение ещё раз. Поддержка других языков пока отсутствует, но
        документация уже объясняет, как всё должно работать. Улучшить безопасность и обработку
        запросов будет нашей следующей задачей.""",
    "uk": """Вчора ми цілий день працювали над програмою, тому що користувачі не могли знайти свої
        дані. Я переписав старий код, зробив його коротшим, і пошук тепер працює набагато швидше.
        Налаштування було спрощено, а зайві залежності вилучено. Будь ласка, перевір з'єднання з базою
        даних, покажи попередження та надішли повідомлення ще раз. Підтримка інших мов поки відсутня,
        але документація вже пояснює, як усе має виконуватися. Покращити безпеку й обробку запитів
        буде нашим наступним завданням.""",
    "bg": """Вчера цял ден работихме по програмата, защото потребителите не можеха да намерят данните
        си. Пренаписах стария код и търсенето сега е много по-бързо. Настройките бяха опростени, а
        излишните зависимости бяха изтрити. Моля, провери връзката с базата данни, покажи
        предупреждение и изпрати съобщението отново. Поддръжката на други езици все още липсва, но
        документацията вече обяснява как трябва да работи всичко. Подобряването на сигурността ще бъде
        нашата следваща стъпка.""",
    "sr": """Јуче смо цео дан радили на програму јер корисници нису могли да пронађу своје податке.
        Поново сам написао стари код и претрага је сада много бржа. Подешавања су поједностављена, а
        непотребне зависности избачене. Молим те провери везу са базом података, прикажи упозорење и
        пошаљи поруку још једном. Подршка за друге језике и даље недостаје, али документација већ
        објашњава како све треба да ради. Побољшање безбедности биће наш следећи корак.""",
    "mk": """Вчера цел ден работевме на програмата бидејќи корисниците не можеа да ги најдат своите
        податоци. Го препишав стариот код и пребарувањето сега е многу побрзо. Поставките беа
        поедноставени, а непотребните зависности избришани. Те молам провери ја врската со базата,
        прикажи предупредување и испрати ја пораката повторно. Поддршката за други јазици сè уште
        недостасува, но документацијата веќе објаснува како треба да работи.""",
    "ar": """عملنا أمس طوال اليوم على البرنامج لأن المستخدمين لم يتمكنوا من العثور على بياناتهم. أعدت
        كتابة الشيفرة القديمة وأصبح البحث أسرع بكثير الآن. تم تبسيط الإعدادات وإزالة الاعتماديات غير
        الضرورية. يرجى التحقق من الاتصال بقاعدة البيانات وعرض تحذير وإرسال الرسالة مرة أخرى. ما زال دعم
        اللغات الأخرى مفقودا ولكن الوثائق تشرح كيف يجب أن يعمل كل شيء. تحسين الأمان هو خطوتنا
        التالية.""",
    "fa": """دیروز تمام روز روی برنامه کار کردیم چون کاربران نمی‌توانستند داده‌های خود را پیدا کنند. کد
        قدیمی را بازنویسی کردم و جستجو اکنون خیلی سریع‌تر است. تنظیمات ساده شدند و وابستگی‌های غیرضروری
        برداشته شدند. لطفا اتصال به پایگاه داده را بررسی کن، یک هشدار نمایش بده و پیام را دوباره بفرست.
        پشتیبانی از زبان‌های دیگر هنوز وجود ندارد اما مستندات توضیح می‌دهد که همه چیز چگونه باید کار
        کند. بهبود امنیت گام بعدی ما خواهد بود.""",
    "ur": """کل ہم نے سارا دن پروگرام پر کام کیا کیونکہ صارفین اپنا ڈیٹا نہیں ڈھونڈ سکتے تھے۔ میں نے
        پرانا کوڈ دوبارہ لکھا ہے اور تلاش اب بہت تیز ہے۔ ترتیبات آسان کر دی گئیں اور غیر ضروری چیزیں
        ہٹا دی گئیں۔ براہ کرم رابطے کی جانچ کریں، انتباہ دکھائیں اور پیغام پھر سے بھیجیں۔ دوسری زبانوں
        کی سہولت ابھی موجود نہیں لیکن دستاویزات بتاتی ہیں کہ سب کچھ کیسے چلنا چاہیے۔""",
    "hi": """कल हमने पूरे दिन प्रोग्राम पर काम किया क्योंकि उपयोगकर्ता अपना डेटा नहीं ढूँढ पा रहे थे।
        मैंने पुराना कोड दोबारा लिखा है और खोज अब बहुत तेज़ है। सेटिंग्स सरल की गईं और अनावश्यक
        निर्भरताएँ निकाली गईं। कृपया डेटाबेस से संपर्क की जाँच करें, चेतावनी दिखाएँ और संदेश फिर से भेजें।
        दूसरी भाषाओं का समर्थन अभी नहीं है, लेकिन दस्तावेज़ बताते हैं कि सब कुछ कैसे चलना चाहिए। सुरक्षा
        में सुधार करना हमारा अगला कदम होगा।""",
    "mr": """काल आम्ही दिवसभर प्रोग्रामवर काम केले कारण वापरकर्त्यांना त्यांची माहिती सापडत नव्हती.
        मी जुना कोड पुन्हा लिहिला आहे आणि शोध आता खूप जलद झाला आहे. रचना सोपी करण्यात आली आणि
        अनावश्यक गोष्टी वगळल्या. कृपया डेटाबेसची जोडणी तपासा, इशारा दाखवा आणि संदेश परत पाठवा.
        इतर भाषांचे समर्थन अजून नाही, पण सगळे कसे चालले पाहिजे ते दस्तऐवजात सांगितले आहे.""",
    "ne": """हिजो हामीले दिनभरि प्रोग्राममा काम गर्‍यौं किनभने प्रयोगकर्ताहरूले आफ्नो डाटा भेट्टाउन सकेनन्।
        मैले पुरानो कोड फेरि लेखेको छु र खोज अहिले धेरै छिटो भएको छ। सेटिङहरू सरल बनाइए र नचाहिने
        कुराहरू झिकिए। कृपया डाटाबेससँगको जडान जाँच्नुहोस्, चेतावनी देखाउनुहोस् र सन्देश पठाउनुहोस्।
        अरू भाषाको समर्थन अझै छैन, तर सबै कसरी चल्नुपर्छ भनेर कागजातले बताउँछ।""",
}
